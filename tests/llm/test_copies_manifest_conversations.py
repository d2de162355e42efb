"""Exact copies, the Merkle manifest and conversation repair against plain Python, on small rows made up here."""

import hashlib
import itertools
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from encore.llm import auction_path, conversations, exact_copies, merkle_manifest

ROW = "doc_id long, text string, lang string, source string, n_chars long, kept string, bitmap string, digest string"


def made_rows(*rows):
    return [(d, t, "en", s, 1, "x", None, None) for d, t, s in rows]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


COPIES = made_rows(
    (1, "One Text", "s"), (2, "one text", "s"), (9, "ONE TEXT", None), (3, None, "s"), (4, "", "s"), (5, "É", "s"), (6, "é", "s"),
    (None, "é", "s"), (7, "x" * 200_000, "s"), (8, "twice", "s"), (8, "twice", "s"), (8, "other", "s"))


@pytest.mark.parametrize("filter_bytes,common_share", [(64 << 20, 10_000), (1, 3)])
def test_copies_against_plain_python(spark, filter_bytes, common_share):
    rows = COPIES + made_rows(*[(100 + i, f"text {i // 7 if i < 300 else i}", "s") for i in range(900)])
    got = exact_copies.mark_copies(spark.createDataFrame(rows, ROW), filter_bytes, common_share).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[sha(lowered(r[1]))].append(r[0])
    assert sorted((r["text_sha256"], str(r["doc_id"])) for r in got) == sorted((h, str(d)) for h, ids in groups.items() for d in ids)
    kept = defaultdict(int)
    for r in got:
        ids = groups[r["text_sha256"]]
        assert (r["group_size"], r["keep_id"]) == (len(ids), max((i for i in ids if i is not None), default=None))
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
        kept[r["text_sha256"]] += r["kept"]
    assert set(kept.values()) == {1}


def test_dropped_copies_leave_whole_rows(spark):
    docs = spark.createDataFrame(COPIES, ROW)
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"][:9]) for r in left.collect()) == [(4, ""), (5, "É"), (6, "é"), (7, "x" * 9), (8, "other"), (8, "twice"), (9, "ONE TEXT")]
    assert exact_copies.mark_copies(docs.where("false")).count() == exact_copies.drop_copies(docs.where("false")).count() == 0


def test_copies_against_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf01}/documents.parquet')")
    want = con.sql(exact_copies.MARKED_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies.documents_with_copies(spark, sf01).collect())) == sorted(want)


def plain_tree(nodes):
    """(root, siblings of every leaf per level as (left, right) texts) of one tree."""
    steps, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, wider = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i : i + 3]
            for k in range(len(run)):
                for leaf in spans[i + k]:
                    steps[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(sha("".join(run)))
            wider.append(sum(spans[i : i + 3], []))
        nodes, spans = above, wider
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_against_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**levels)
    sizes = {None: 4, "": 1, "a": 31, "é": 28, "z": 9, "b": 2}
    leaves = {s: [sha(f"{s}{i}") for i in range(n)] for s, n in sizes.items()}
    rows = [(s, i - 3, leaf, f"was {leaf}") for s, group in leaves.items() for i, leaf in enumerate(group)]
    random.Random(3).shuffle(rows)
    got = merkle_manifest.build_manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string, steps string"), keep=["steps"])
    got = got.toDF("source", "doc_id", "leaf", "subroot", "root", "path", "steps")
    got = got.withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("path"))).withColumn("all", merkle_manifest.siblings_digest(F.col("path")))
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree(leaves[s]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    want = {}
    for s, top in zip(order, tops):
        for i, (leaf, steps) in enumerate(zip(leaves[s], trees[s][1])):
            want[s, i - 3] = (leaf, trees[s][0], root, f"was {leaf}", root, sha("".join(a + b for a, b in steps + top)))
    assert {(r["source"], r["doc_id"]): (r["leaf"], r["subroot"], r["root"], r["steps"], r["folded"], r["all"]) for r in got.collect()} == want


def test_manifest_of_few_and_odd_rows(spark):
    leaf = merkle_manifest.leaf_digest(*map(F.col, ("doc_id", "text")))
    rows = spark.createDataFrame([(7, "é\n", "s"), (None, None, "s"), (7, "é\n", "s")], "doc_id long, text string, source string").withColumn("leaf", leaf)
    got = merkle_manifest.build_manifest(rows).orderBy("doc_id").collect()
    assert [r["leaf"] for r in got] == [sha("--"), sha("1:73:é\n"), sha("1:73:é\n")]
    assert {r["root"] for r in got} == {sha("".join(r["leaf"] for r in got))}
    one = merkle_manifest.build_manifest(rows.where("doc_id is null")).collect()
    assert [(r["root"], r["subroot"], r["steps"]) for r in one] == [(sha("--"), sha("--"), [])]
    assert merkle_manifest.build_manifest(rows.where("false")).count() == 0


def all_repairs(codes, most_inserts=3):
    """(cost, edits) of every way to a legal conversation, by trying them all."""
    for edits in itertools.chain(*[set(itertools.permutations("I" * n + "x" * len(codes))) for n in range(most_inserts + 1)]):
        choices = [("KRD" if codes[sum(e == "x" for e in edits[:i])] != "-" else "D") if e == "x" else "I" for i, e in enumerate(edits)]
        for letters in itertools.product(*choices):
            options, cost, at = [""], 0, 0
            for letter in letters:
                code = "" if letter == "I" else codes[at]
                at += letter != "I"
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter] + 3 * (letter in "KR" and code.isupper())
                options = [o + r for o in options for r in {"K": code.lower(), "D": " "}.get(letter, "ua")]
            for roles in options:
                turns = roles.replace(" ", "").removeprefix("s") if "u" in roles else roles.replace(" ", "")
                if turns == "ua" * (len(turns) // 2):
                    yield cost, "".join(letters)


def test_edits_against_all_repairs():
    for n in range(4):
        for codes in itertools.product("-suaxSUA", repeat=n):
            assert auction_path.cheapest_edits("".join(codes)) == min(all_repairs(codes)), codes
    assert auction_path.cheapest_edits("ua" * 5000) == (0, "K" * 10_000)


def test_conversation_repair(spark):
    # All turns are made up for this test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", " \n"), (1, 6, "user", "Why"),
        (2, None, None, None), (3, 4, "assistant", "First."), (4, 1, "user", "A?"), (4, 2, "user", "B?"), (5, 1, "tool", "Odd.")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, mark string, place int")
    repairs = conversations.plan_repairs(docs)
    got = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert got[1] == (2, 1, 1, 1, 2, 12, "KKKDDD")
    assert got[2] == (0, 1, 0, 0, 0, 4, "D")
    assert got[3] == (0, 0, 0, 0, 0, 3, "IK")
    assert got[4] == (0, 0, 0, 0, 1, 3, "KR")
    assert got[5] == (0, 0, 0, 0, 0, 4, "D")
    turns = conversations.repaired_turns(docs, repairs)
    lines = defaultdict(list)
    for r in turns.orderBy("conv_id", "place").collect():
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert lines == {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"], 3: ["user:", "assistant:First."], 4: ["user:A?", "assistant:B?"]}
    assert dict(conversations.conversation_digests(turns).collect()) == {k: sha("\n".join(v)) for k, v in lines.items()}
    nothing = docs.where("false")
    assert conversations.plan_repairs(nothing).count() == conversations.repaired_turns(nothing, conversations.plan_repairs(nothing)).count() == 0
