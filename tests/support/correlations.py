"""Brute-force reference for correlation peers and groups, comparing every pair of symbols in each sector."""

import statistics
from itertools import permutations


def compute_pair_correlations(
    returns: dict[str, dict], sectors: list[set[str]]
) -> dict[tuple[str, str], tuple[int, float]]:
    pairs = {}
    for left, right in {
        pair
        for members in sectors
        for pair in permutations(members & returns.keys(), 2)
    }:
        common_days = returns[left].keys() & returns[right].keys()
        x, y = (
            [returns[symbol][day] for day in common_days] for symbol in (left, right)
        )
        if len(common_days) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
            pairs[left, right] = len(common_days), statistics.correlation(x, y)
    return pairs


def find_top_peers(returns: dict[str, dict], sectors: list[set[str]]) -> list[dict]:
    pairs = compute_pair_correlations(returns, sectors)
    rows = []
    for symbol in returns:
        peers = sorted(
            (-round(corr, 6), peer, days, corr)
            for (left, peer), (days, corr) in pairs.items()
            if left == symbol
        )
        rows += [
            {
                "symbol": symbol,
                "position": rank,
                "peer": peer,
                "days": days,
                "correlation": corr,
            }
            for rank, (_, peer, days, corr) in enumerate(peers[:5], 1)
        ]
    return rows


def find_connected_components(
    returns: dict[str, dict], sectors: list[set[str]]
) -> list[dict]:
    edges = [
        pair
        for pair, (_, corr) in compute_pair_correlations(returns, sectors).items()
        if corr >= 0.6
    ]
    components = {symbol: {symbol} for symbol in returns}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return [
        {
            "symbol": symbol,
            "group_id": min(component),
            "group_size": len(component),
            "link_count": sum(src == symbol for src, _ in edges),
        }
        for symbol, component in components.items()
    ]
