"""Unions, declared schemas, tolerant reads of damaged folders, and environment routing."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path
from collections import Counter

import pytest
from wagerkit.sources.files import tolerant_read
from wagerkit.sources.routing import Environment, environment_label
from wagerkit.sources.schemas import LEGS_SCHEMA, SchemaMismatch, conform
from wagerkit.sources.tables import read_parquet, read_source
from wagerkit.sources.union import UnionTypeError, union_by_name, union_by_position


def test_union_by_position_refuses_other_types(spark, small_dir):
    online = read_source(spark, small_dir, "bet_legs")
    retail = read_source(spark, small_dir, "gameplay_legs")
    with pytest.raises(UnionTypeError):
        union_by_position([online, retail])
    assert union_by_position([online, online]).count() == 2 * online.count()


def test_union_by_name_puts_swapped_columns_right(spark):
    a = spark.createDataFrame([(1, "comp", "market")], "id int, competition string, market string")
    b = spark.createDataFrame([(2, "market2", "comp2")], "id int, market string, competition string")
    assert union_by_name([a, b]).collect()[1].asDict() == {"id": 2, "competition": "comp2", "market": "market2"}
    # By position the same pair mixes the two columns up without error.
    assert union_by_position([a, b]).collect()[1].competition == "market2"


def test_conform_refuses_missing_or_retyped_columns(spark, small_dir):
    legs = read_source(spark, small_dir, "bet_legs")
    assert conform(legs, LEGS_SCHEMA).count() == legs.count()
    with pytest.raises(SchemaMismatch):
        conform(legs.drop("load_date"), LEGS_SCHEMA)
    with pytest.raises(SchemaMismatch):
        conform(legs.withColumn("leg_number", legs.leg_number.cast("bigint")), LEGS_SCHEMA)


def _legs_folder(spark, small_dir) -> str:
    folder = tempfile.mkdtemp(prefix="legs-files-")
    read_source(spark, small_dir, "bet_legs").repartition(3).write.mode("overwrite").parquet(f"{folder}/legs")
    return f"{folder}/legs"


def test_corrupt_file_is_skipped_only_when_tolerated(spark, small_dir):
    folder = _legs_folder(spark, small_dir)
    with open(os.path.join(folder, "part-99999-junk.parquet"), "wb") as out:
        out.write(b"made-up junk, not parquet" * 10)  # deliberately corrupted file for this test
    with pytest.raises(Exception):
        read_parquet(spark, folder, LEGS_SCHEMA).count()
    rows, skipped = tolerant_read(spark, folder, LEGS_SCHEMA, ignore_corrupt=True)
    expected = read_source(spark, small_dir, "bet_legs")
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, expected.collect()))
    assert len(skipped) == 1 and skipped[0].endswith("part-99999-junk.parquet")
    with pytest.raises(Exception):  # tolerance did not stay on for later reads
        read_parquet(spark, folder, LEGS_SCHEMA).count()


def test_missing_file_is_skipped_only_when_tolerated(spark, small_dir):
    folder = _legs_folder(spark, small_dir)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    strict = read_parquet(spark, folder, LEGS_SCHEMA)
    tolerant = read_parquet(spark, folder, LEGS_SCHEMA, ignore_missing=True)
    removed = spark.read.parquet(os.path.join(folder, files[0])).collect()
    os.remove(os.path.join(folder, files[0]))
    with pytest.raises(Exception):
        strict.count()
    everything = Counter(map(tuple, read_source(spark, small_dir, "bet_legs").collect()))
    assert Counter(map(tuple, tolerant.collect())) == everything - Counter(map(tuple, removed))


@pytest.mark.parametrize(
    "catalog,label",
    [("sandbox", "dev"), ("dev_x", "dev"), ("other", "dev"), ("qa_x", "qa"), ("projects", "prd"), ("prd_x", "prd")],
)
def test_environment_labels(catalog, label):
    assert environment_label(catalog) == label


def test_environment_settings_and_isolation(spark):
    spark.conf.set("wagerkit.schema", "conf_schema")
    try:
        env = Environment.resolve(spark, catalog="qa_x")
        assert (env.catalog, env.schema, env.label) == ("qa_x", "conf_schema", "qa")
        other = Environment.resolve(spark, catalog="prd_x", schema="conf_schema")
        assert env.table_name("t") != other.table_name("t")
    finally:
        spark.conf.unset("wagerkit.schema")
    assert Environment.resolve(spark).schema == "betting"


def test_environment_without_session_raises():
    # A fresh interpreter has no active session.
    code = (
        "from wagerkit.sources.routing import Environment\n"
        "try:\n    Environment.resolve(None)\nexcept RuntimeError:\n    print('raised')\n"
    )
    root = Path(__file__).resolve().parents[1]
    out = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert out.stdout.strip() == "raised"


def test_routed_publish_keeps_catalogs_apart(spark, small_dir):
    from wagerkit.plans.jobs import routed_ledger_publish

    qa = routed_ledger_publish(spark, small_dir, catalog="qa_iso", schema="ledger_iso")
    assert qa.count() == spark.read.parquet(f"{small_dir}/bet_ledger.parquet").count()
    qa_env = Environment.resolve(spark, catalog="qa_iso", schema="ledger_iso")
    prd_env = Environment.resolve(spark, catalog="prd_iso", schema="ledger_iso")
    assert spark.catalog.tableExists(qa_env.table_name("bet_ledger"))
    assert not spark.catalog.tableExists(prd_env.table_name("bet_ledger"))
    assert (qa_env.label, prd_env.label) == ("qa", "prd")
