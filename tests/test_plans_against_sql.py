"""Check that every plan with an equivalent SQL query matches DuckDB's result for that query."""

import importlib
import inspect
import pkgutil

import duckdb
import pytest

from barhouse import plans
from barhouse.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
STATEMENTS = [
    pytest.param(sql, id=name, marks=pytest.mark.plan(run=plan))
    for module in MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and not name.startswith("_")
    and (sql := getattr(module, f"{name.upper()}_SQL", None))
]


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("sql", STATEMENTS)
def test_plan_matches_reference_sql(result, database, sql):
    cursor = database.execute(sql)
    columns = [column[0] for column in cursor.description]
    assert_same_rows(result, [dict(zip(columns, row)) for row in cursor.fetchall()])
    assert list(result[0]) == columns
