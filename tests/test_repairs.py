"""Repaired details and the summaries they restate, against plain Python."""

from collections import defaultdict

import pytest

from encore.plans import repairs
from encore.plans.catalog import keyed_versions, raw_topic
from encore.schemas import ATTRIBUTES, DETAILS
from tests import brute
from tests.compare import same_rows

IDS = ("albumID", "artistID", "genreID")


def _repaired(r, versions):
    ids = tuple(r[c] for c in IDS)
    if ids != ("UNKNOWN",) * 3 or r["key"] is None:
        return ids
    own = versions.get(r["key"], [])
    v = brute.in_force(own, r["t"])
    if v is None or v["deleted"]:
        v = next((w for w in own if w["t"] > r["t"] and not w["deleted"]), None)
    return tuple(v[c] for c in IDS) if v else ids


@pytest.mark.parametrize("name", ["sf001", "sf01", "odd"])
def test_repair(spark, request, name, tmp_path):
    folder = request.getfixturevalue(name)
    versions = brute.versions_by_key(brute.decoded(folder, ATTRIBUTES))
    before, after = defaultdict(list), defaultdict(list)
    for r in brute.usable_details(folder, None):
        for side, ids in ((before, [r[c] for c in IDS]), (after, _repaired(r, versions))):
            for level, group in zip(("album", "artist", "genre"), ids):
                if group is not None:
                    side[level, group].append(r["rv"])
    want = []
    for k in before.keys() | after.keys():
        old, new = before.get(k, []), after.get(k, [])
        if len(old) != len(new):
            want.append((*k, len(old), sum(old) / len(old) if old else None, len(new), sum(new) / len(new) if new else None))
    out = str(tmp_path / "repair")
    repairs.write_repair(spark, raw_topic(spark, folder, DETAILS), raw_topic(spark, folder, ATTRIBUTES), out)
    same_rows(spark.read.parquet(f"{out}/restated"), want)

    details = spark.read.parquet(f"{out}/details")
    live = [r for r in brute.decoded(folder, DETAILS) if not r["deleted"]]
    same_rows(details.select("partition", "seq", *IDS), [(r["partition"], r["seq"], *_repaired(r, versions)) for r in live])
    again = repairs.repaired_details(details.drop("repaired"), keyed_versions(raw_topic(spark, folder, ATTRIBUTES), ATTRIBUTES)[0])
    assert repairs.restated_summaries(again).count() == 0
