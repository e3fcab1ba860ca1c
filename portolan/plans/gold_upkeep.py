"""Gold and feature tables kept up to date by what each batch of fetched pages changes in silver.

A batch's records are compared with the versions of the same projects in silver. Where values differ, the old ones are taken out of
the gold totals and the new ones added, so the work on gold grows with the batch and not with silver. All tables of one
state are written before a single small file names them together; a stop at any point leaves the state before the batch,
and the next run does that batch again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions.numeric import money
from portolan.operators import projects
from portolan.session import materialize, state_path
from portolan.sources import api_pages as pages
from portolan.sources.tables import read_input, read_text_file, write_text_file

_GROUP = ["region", "primary_sector"]
_NEWNESS = ("fetched_at", "page_offset")
#: Exact total, amounts, amounts too large for an exact total, and projects of a group.
_SUMS = ("total", "n_amounts", "n_large", "project_count")


def _signed_sums(rows: DataFrame) -> DataFrame:
    """Sums per group over rows whose ``sign`` says whether they come or go."""
    sign, usd = F.col("sign"), F.col("commitment_usd")
    exact = money(usd)
    return rows.groupBy(*_GROUP).agg(
        F.coalesce(F.sum(F.when(sign > 0, exact).otherwise(-exact)), F.lit(0)).cast("decimal(38,4)").alias("total"),
        F.sum(F.when(usd.isNotNull(), sign).otherwise(0)).alias("n_amounts"),
        F.sum(F.when(usd.isNotNull() & exact.isNull(), sign).otherwise(0)).alias("n_large"),
        F.sum(sign).alias("project_count"))


class GoldState:
    """Silver, gold and feature tables that one set of merged pages gives, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables: dict[str, str] = json.loads(read_text_file(spark, f"{root}/_STATE") or "{}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.tables[name])

    def gold(self) -> DataFrame:
        total = F.when(F.col("n_large") > 0, F.col("large_total")).when(F.col("n_amounts") > 0, F.col("total").cast("double"))
        return self.read("gold.commitments_by_sector").select(*_GROUP, total.alias("total_commitment_usd"), "project_count")

    def merge(self, fetched: DataFrame) -> None:
        """Take in the kept project pages of ``fetched`` that aren't merged yet."""
        new = fetched.join(self.read("silver.merged_pages"), "fetch_id", "left_anti") if self.tables else fetched
        new = materialize(new)
        if self.tables and new.isEmpty():
            return
        records = projects.type_records(pages.project_records(new), *_NEWNESS)
        values = F.struct(*[c for c in records.columns if c != "project_id"])
        latest = records.groupBy("project_id").agg(F.max_by(values, F.struct(*_NEWNESS)).alias("after"))
        if not self.tables:
            silver = records.limit(0)
            gold = _signed_sums(silver.withColumn("sign", F.lit(1))).withColumn("large_total", F.lit(None).cast("double"))
            features, merged = projects.build_features(silver), new.select("fetch_id").limit(0)
        else:
            silver, gold, features, merged = map(self.read, (
                "silver.projects", "gold.commitments_by_sector", "ml.project_features", "silver.merged_pages"))

        known = silver.select("project_id", values.alias("before"))
        newer = F.col("before").isNull() | (_newness("after") > _newness("before"))
        changes = materialize(latest.join(known, "project_id", "left").where(newer))
        after = changes.select("project_id", "after.*")
        silver = materialize(silver.join(changes.select("project_id"), "project_id", "left_anti").unionByName(after))

        signed = changes.select(F.explode(F.array(*(
            F.struct(F.lit(sign).alias("sign"), *[F.col(f"{side}.{c}").alias(c) for c in (*_GROUP, "commitment_usd")], F.col(side).isNotNull().alias("held"))
            for side, sign in (("before", -1), ("after", 1))))).alias("r")).select("r.*").where("held")
        gold = self._add(gold, materialize(_signed_sums(signed)), silver)
        features = features.join(changes.select("project_id"), "project_id", "left_anti").unionByName(projects.build_features(after))
        self._write({"silver.projects": silver, "gold.commitments_by_sector": gold, "ml.project_features": features,
                     "silver.merged_pages": merged.union(new.select("fetch_id")).distinct()})

    @staticmethod
    def _add(gold: DataFrame, delta: DataFrame, silver: DataFrame) -> DataFrame:
        """Gold with the changes added. Sums with amounts that only a double holds can't be undone, so those groups are summed anew."""
        both = gold.drop("large_total").union(delta.select(*_GROUP, *_SUMS)).groupBy(*_GROUP).agg(
            *[F.sum(c).cast("decimal(38,4)" if c == "total" else "long").alias(c) for c in _SUMS])
        both = both.where("project_count > 0")
        large = both.where("n_large > 0").select(*[F.col(c).alias(f"_{c}") for c in _GROUP])
        same = F.col("region").eqNullSafe(F.col("_region")) & F.col("primary_sector").eqNullSafe(F.col("_primary_sector"))
        anew = silver.join(large, same, "left_semi").groupBy(*[F.col(c).alias(f"_{c}") for c in _GROUP]).agg(F.sum("commitment_usd").alias("large_total"))
        return both.join(anew, same, "left").select(*_GROUP, *_SUMS, "large_total")

    def _write(self, tables: dict[str, DataFrame]) -> None:
        version, paths = uuid.uuid4().hex[:12], {}
        for name, table in tables.items():
            paths[name] = f"{self.root}/{name.replace('.', '/')}/v-{version}"
            table.write.parquet(paths[name])
        write_text_file(self.spark, f"{self.root}/_STATE", json.dumps(paths))
        self.tables = paths


def _newness(side: str) -> Column:
    return F.struct(*[F.col(f"{side}.{c}") for c in _NEWNESS])


def upsert_gold(spark: SparkSession, api_pages: DataFrame, root: str, batches: int = 1) -> DataFrame:
    """Merge all kept pages that the tables under ``root`` lack, in so many batches by fetch, and return gold."""
    state, kept = GoldState(spark, root), materialize(pages.kept_project_pages(api_pages))
    for batch in range(batches):
        state.merge(kept.where(F.pmod(F.xxhash64("fetch_id"), F.lit(batches)) == batch) if batches > 1 else kept)
    return state.gold()


def upsert_gold_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Gold commitments maintained from what each batch of pages changed in silver."""
    return upsert_gold(spark, read_input(spark, root, "api_pages"), state_path(spark, "gold_upkeep", root))
