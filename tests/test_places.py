"""Test the place queries that have no plain SQL definition against brute-force implementations."""

import statistics
from collections import Counter
from operator import itemgetter

from fleetloom.places.queries import cell_pagerank, stop_hubs, travel_time_reach
from tests import brute_force
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, run_sql_definition


def moves_by_organization(data_dir: str) -> dict[str, list[tuple]]:
    """Return each organization's moves as (source cell, destination cell, seconds) tuples."""
    rows_by_org = group_by_key(
        run_sql_definition("cell_moves", data_dir), itemgetter(0)
    )
    return {
        org_id: [(row[1:3], row[3:5], row[6]) for row in rows]
        for org_id, rows in rows_by_org.items()
    }


def test_cell_pagerank(spark, data_dir):
    expected = [
        (org_id, *cell, score)
        for org_id, moves in moves_by_organization(data_dir).items()
        for cell, score in brute_force.pagerank([move[:2] for move in moves]).items()
    ]
    assert_same_rows(cell_pagerank(spark, data_dir), expected)


def test_travel_time_reach(spark, data_dir):
    expected = []
    for org_id, moves in moves_by_organization(data_dir).items():
        _, origin = min(
            (-count, cell) for cell, count in Counter(move[0] for move in moves).items()
        )
        moves_by_edge = group_by_key(moves, itemgetter(0, 1))
        costs = {
            edge: statistics.mean(move[2] for move in edge_moves)
            for edge, edge_moves in moves_by_edge.items()
        }
        expected += [
            (org_id, *cell, cost)
            for cell, cost in brute_force.shortest_path_costs(costs, origin).items()
        ]
    assert_same_rows(travel_time_reach(spark, data_dir), expected)


def test_stop_hubs(spark, data_dir):
    columns = "organization_id, arrived_at, vehicle_id, (epoch_us(left_at) - epoch_us(arrived_at)) / 1e6, lat, lng"
    expected = []
    for stops in group_by_key(
        run_sql_definition("vehicle_stops", data_dir, columns), itemgetter(0)
    ).values():
        for hub in brute_force.find_clusters({stop: stop[4:] for stop in stops}, 0.3):
            _, _, vehicle_ids, dwell_seconds, lats, lngs = zip(*hub)
            centroid = statistics.mean(lats), statistics.mean(lngs)
            expected.append(
                (
                    *min(hub)[:3],
                    len(hub),
                    len(set(vehicle_ids)),
                    sum(dwell_seconds),
                    *centroid,
                )
            )
    assert_same_rows(stop_hubs(spark, data_dir), expected)
