"""The donor model chain over one folder of landed input tables.

``DonorChain`` composes the jobs lazily: normalised donors and gifts, typed gifts, base
metrics, behavioral features and RFM segmentation. Each stage is a DataFrame built on
the previous one, so one action runs one optimised plan. What is read several times is saved
once to the shared checkpoint folder: gifts under their canonical names, and the features, which
scoring reads for the quartile edges and for every donor. ``write`` materialises a stage as a
warehouse table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope.functions import scoring
from givingscope.operators import cadence, gifts, identity, metrics, quality, rfm
from givingscope.operators.donor_state import donor_state, metrics_of_state
from givingscope.schemas import DONOR_BASE_METRICS, GIFT_COLUMNS
from givingscope.session import checkpoint_dir, new_run_dir
from givingscope.sources.tables import InputTables
from givingscope.sources.versions import Load, write_table

AS_OF = metrics.AS_OF


def write_data_tests(load: Load, base: DataFrame) -> None:
    """Run the data tests on the base metrics and write what each finds as its own table."""
    tests = {
        "dq_unique_family_name": quality.unique_check(base, "family_name"),
        "dq_not_null": quality.not_null_check(base),
        "dq_schema": quality.schema_check(load.spark, base.schema, DONOR_BASE_METRICS),
    }
    for name, found in tests.items():
        load.write(found, name)


@dataclass
class DonorChain:
    spark: SparkSession
    source_dir: str
    as_of: str = AS_OF
    monthly_gap_days: float = scoring.MONTHLY_GAP_DAYS
    churn_days: int = scoring.CHURN_DAYS
    lapse_factor: float = scoring.LAPSE_FACTOR
    gift_filter: object = None  # optional Column on typed gifts (e.g. gifts before a date)
    same_gifts: DonorChain | None = None  # a chain over the same folder whose saved gifts are used again
    tables: InputTables = field(init=False)

    def __post_init__(self):
        self.tables = InputTables(self.spark, self.source_dir)

    # -- identity -------------------------------------------------------------------
    @cached_property
    def donors_norm(self) -> DataFrame:
        return identity.normalize_donors(self.tables.donor_records, self.tables.name_lookup)

    @cached_property
    def transactions_norm_lines(self) -> DataFrame:
        """Normalised gift lines, ``file_name`` kept."""
        return identity.normalize_transactions(self.tables.gift_records, self.tables.name_lookup)

    @cached_property
    def transactions_norm(self) -> DataFrame:
        return self.transactions_norm_lines.select(*GIFT_COLUMNS)

    @cached_property
    def typed_norm(self) -> DataFrame:
        """Normalised gift lines with a valid date, ``gift_ts`` in place of the text."""
        return self._chosen(gifts.typed_gifts(self.transactions_norm_lines))

    def _chosen(self, typed: DataFrame) -> DataFrame:
        return typed if self.gift_filter is None else typed.where(self.gift_filter)

    @cached_property
    def _all_gifts_saved(self) -> DataFrame:
        if self.same_gifts is not None:
            return self.same_gifts._all_gifts_saved
        typed = gifts.typed_gifts(self.tables.gift_records.select("trans_date", "family_name", "currency_type", "amount"))
        named = identity.normalize_transactions(typed, self.tables.name_lookup).select("family_name", "gift_ts", "amount")
        folder = new_run_dir(self.spark, "named-gifts")
        named.write.parquet(folder)
        return self.spark.read.schema(named.schema).parquet(folder)

    @cached_property
    def gifts_saved(self) -> DataFrame:
        """Name, time and amount of :attr:`typed_norm`, written once for jobs that read them several times.

        Dates are parsed and names looked up only once. Gifts of one name mostly lie together then, so
        that counting them by donor shuffles few rows.
        """
        return self._chosen(self._all_gifts_saved)

    # -- models ---------------------------------------------------------------------
    @cached_property
    def base_metrics(self) -> DataFrame:
        """Metrics and profile of each donor. Equal amounts of a name are counted together before the
        name rules, so that these meet far fewer rows than there are gift lines."""
        typed = self._chosen(gifts.typed_gifts(self.tables.gift_records))
        state = identity.normalize_transactions(donor_state(typed, "currency_type"), self.tables.name_lookup)
        return metrics.with_profiles(metrics_of_state(state, self.as_of), self.donors_norm)

    @cached_property
    def base_metrics_saved(self) -> DataFrame:
        """The base metrics written once to the shared checkpoint folder, for jobs that read them
        several times."""
        checkpoint_dir(self.spark)
        return self.base_metrics.checkpoint(eager=True)

    @cached_property
    def features(self) -> DataFrame:
        base = metrics.with_profiles(metrics_of_state(donor_state(self.gifts_saved), self.as_of), self.donors_norm)
        return cadence.behavioral_features(base, self.gifts_saved, self.monthly_gap_days)

    @cached_property
    def features_saved(self) -> DataFrame:
        """The behavioral features written once to the shared checkpoint folder.

        Scoring reads the features twice (the quartile edges, then every donor against
        them); reading a saved copy keeps the gift scan, normalisation and cadence
        windows to one run, and a lost executor recomputes from the copy, not the gifts.
        """
        checkpoint_dir(self.spark)
        return self.features.checkpoint(eager=True)

    @cached_property
    def segmentation(self) -> DataFrame:
        return rfm.segment_donors(self.features_saved, self.churn_days, self.lapse_factor)

    @cached_property
    def positive_amounts(self) -> DataFrame:
        """Amounts > 0 of the normalised, typed gift lines (repeats kept)."""
        return self.typed_norm.where(F.col("amount") > 0).select("amount")

    # -- materialisation --------------------------------------------------------------
    def write(self, df: DataFrame, table: str, root: str | None = None) -> DataFrame:
        return write_table(df, table, root)
