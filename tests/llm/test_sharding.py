import hashlib
from collections import Counter

import pytest
import xxhash

from tests.builders import collect_dicts
from tests.llm.texts import edge_case_corpus, canonicalize_rows
from tickloom.llm import jobs, sharding
from tickloom.llm.corpus import read_documents
from tickloom.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    assign_slots,
    build_shard_manifest,
    make_shard_names,
    write_shards,
)


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "preferences", lambda shard, slots: iter(preferences[shard])
    )
    assert "".join(assign_slots(["c", "a", "b"], 7)) == "babacca"


@pytest.mark.parametrize(("count", "slots"), [(1, 2), (7, 7), (5, 101), (12, 257)])
def test_lookup_table_matches_brute_force_reference(count, slots):
    shards = make_shard_names(count)
    shard_by_slot = {}
    for turn in range(slots):
        digest = hashlib.sha256(shards[turn % count].encode()).hexdigest()
        preferences = [
            (int(digest[:16], 16) + n * (int(digest[16:32], 16) % (slots - 1) + 1))
            % slots
            for n in range(slots)
        ]
        shard_by_slot[
            min(set(preferences) - shard_by_slot.keys(), key=preferences.index)
        ] = shards[turn % count]
    assert assign_slots(shards, slots) == [shard_by_slot[slot] for slot in range(slots)]


def test_empty_input_returns_empty_manifest(spark):
    assert (
        build_shard_manifest(
            assign_shards(
                edge_case_corpus(spark).limit(0), make_shard_names(2), slots=7
            )
        ).collect()
        == []
    )


def test_slots_are_balanced_and_adding_a_shard_reassigns_few():
    before = assign_slots(make_shard_names(50))
    after = assign_slots(make_shard_names(51))
    assert set(Counter(before).values()) == {1_310, 1_311}
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * DEFAULT_SLOTS / 51


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("ab", 2**31 - 1), ("", 7), ("aa", 7), ("abc", 2)]
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(list(shards), slots)


def test_job_writes_each_document_to_its_assigned_shard(full_spark, data_dir, tmp_path):
    written_rows = collect_dicts(
        jobs.sharded_documents(full_spark, data_dir, str(tmp_path / "shards"), 8),
        "doc_id",
    )
    shard_by_slot = assign_slots(make_shard_names(8))
    for row in written_rows:
        slot = (
            int.from_bytes(
                xxhash.xxh64_digest(str(row["doc_id"]).encode(), seed=42), signed=True
            )
            % DEFAULT_SLOTS
        )
        assert (row.pop("slot"), row.pop("shard")) == (slot, shard_by_slot[slot])
    assert written_rows == collect_dicts(read_documents(full_spark, data_dir), "doc_id")
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 8


def test_edge_case_rows_are_assigned_without_shuffle_and_round_trip(
    spark, tmp_path, capsys
):
    docs = edge_case_corpus(spark)
    sharded_df = assign_shards(
        docs.selectExpr("*", "'old' AS shard", "'old' AS slot"),
        ["007", "b", "c"],
        slots=307,
    )
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert canonicalize_rows(
        written_df.drop("slot", "shard").collect()
    ) == canonicalize_rows(docs.collect())
    assert collect_dicts(build_shard_manifest(written_df), "shard") == collect_dicts(
        build_shard_manifest(sharded_df), "shard"
    )
    assert written_df.filter("doc_id IS NULL").select("slot").distinct().count() == 2
