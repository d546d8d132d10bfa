"""The modelling panel, partitioned by month and updated incrementally for deliveries, withdrawals and new indicators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least, lit, struct

from shutterwatch import census, cleaning
from shutterwatch.census import PERIOD, PREMISES_ID, ROW_ID
from shutterwatch.cleaning import AREA_FILL
from shutterwatch.operators.columns import map_columns
from shutterwatch.operators.imputation import DONOR
from shutterwatch.operators.joins import lookup_join
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.concurrency import run_concurrently
from shutterwatch.runtime.small import collect_bounded
from shutterwatch.sources.period_table import Period, PeriodTable
from shutterwatch.sources.tables import TableStore
from shutterwatch.sources.versions import VersionStore

# Audit columns: the updates that inserted, last modified and withdrew a row.
ADDED_BY = "added_by"
REPAIRED_BY = "repaired_by"
WITHDRAWN_BY = "withdrawn_by"

# A row's raw area fields as delivered, and whether any of them was missing.
_OWN_AREA, _LACKS_AREA = "own_area", "lacks_area"
_MAX_MONTHS = 100_000


def _collect_months(df: DataFrame) -> set[Period]:
    return set(
        collect_bounded(df.select(PERIOD).distinct(), _MAX_MONTHS, "report periods")[
            PERIOD
        ].to_pylist()
    )


def _donor_dependent_months(records: DataFrame) -> DataFrame:
    """Return the distinct (premises, month) pairs with records that need donor imputation."""
    return (
        records.where(~AREA_FILL.is_complete & col(PREMISES_ID).isNotNull())
        .select(PREMISES_ID, PERIOD)
        .distinct()
    )


def _exclude_rows(df: DataFrame, excluded: DataFrame) -> DataFrame:
    flags = excluded.select(ROW_ID, lit(True).alias("is_unwanted"))
    return (
        lookup_join(df, flags, [ROW_ID], ROW_ID)
        .where("is_unwanted IS NULL")
        .drop("is_unwanted")
    )


def _build_panel_rows(
    records: DataFrame, indicators: DataFrame, donors: DataFrame, delivery_id: str
) -> DataFrame:
    required_donors = donors.join(
        _donor_dependent_months(records), PREMISES_ID, "left_semi"
    )
    raw_area_columns = {
        _OWN_AREA: struct(*census.AREA_COLUMNS),
        _LACKS_AREA: ~AREA_FILL.is_complete,
    }
    cleaned = cleaning.add_area_indicators(
        cleaning.clean_records(records.withColumns(raw_area_columns), required_donors),
        indicators,
    )
    null_audit_columns = (
        lit(None).cast("string").alias(name) for name in (REPAIRED_BY, WITHDRAWN_BY)
    )
    return cleaned.select(
        *census.PANEL_COLUMNS,
        *raw_area_columns,
        lit(delivery_id).alias(ADDED_BY),
        *null_audit_columns,
    )


def _find_changed_rows(
    stored: DataFrame,
    indicators: DataFrame,
    update_id: str,
    new_donors: DataFrame | None = None,
) -> DataFrame:
    """Return updated versions of the stored rows whose indicators change or, given ``new_donors``, whose area changes.

    A null donor resets a row to its originally delivered area.
    """
    area = struct(*census.AREA_COLUMNS, *census.INDICATORS)
    df = stored.withColumn("before", area).drop(*census.INDICATORS)
    if new_donors is not None:
        # Text cleaning is not idempotent, so start again from the raw area names.
        incomplete = df.where(_LACKS_AREA).withColumns(
            {name: col(_OWN_AREA)[name] for name in census.AREA_COLUMNS}
        )
        imputed = AREA_FILL.take_donor(
            lookup_join(incomplete, new_donors, [PREMISES_ID], ROW_ID, "inner")
        )
        text_columns = set(census.AREA_COLUMNS) & set(census.TEXT_COLUMNS)
        df = cleaning.rename_areas(map_columns(imputed, text_columns, cleaning.cleaned))
    changed = cleaning.add_area_indicators(df, indicators).where(
        ~area.eqNullSafe(col("before"))
    )
    return changed.withColumn(REPAIRED_BY, lit(update_id)).select(stored.columns)


@dataclass(frozen=True)
class MonthlyPanel:
    """An incrementally maintained panel in ``store`` that always matches a full rebuild from all non-withdrawn records.

    Two state tables track each premises' imputation donor and the months in which it has missing area fields (gaps).
    A delivery therefore reads only the partitions affected by its records or new donors, and earlier deliveries are
    never reread. The state tables are published last, so an interrupted call can safely be retried.

    Every update returns the months it rewrote, with their ``added_rows``, ``repaired_rows`` and ``withdrawn_rows``
    counts. Updates are idempotent: repeating one rewrites nothing.
    """

    store: TableStore

    @property
    def table(self) -> PeriodTable:
        """The underlying table, including the ``added_by``, ``repaired_by`` and ``withdrawn_by`` audit columns."""
        return PeriodTable(self.store, "monthly_panel.parquet", PERIOD)

    def read(
        self, first_period: int | None = None, last_period: int | None = None
    ) -> DataFrame:
        """Read the non-withdrawn rows, optionally limited to a range of months."""
        return self.table.read(first_period, last_period).where(
            col(WITHDRAWN_BY).isNull()
        )

    @property
    def _ledgers(self) -> VersionStore:
        return VersionStore(self.store.spark, self.store.path("monthly_panel_donors"))

    def _publish(self, donors: DataFrame, gaps: DataFrame) -> None:
        def write_state(state_path: str) -> None:
            run_concurrently(
                self.store.spark,
                lambda: donors.write.parquet(f"{state_path}/donors"),
                lambda: gaps.write.parquet(f"{state_path}/gaps"),
            )

        self._ledgers.publish(write_state)

    def _begin_update(self) -> list[DataFrame]:
        """Complete any interrupted partition swap, and return the donors and gaps tables."""
        if (state_path := self._ledgers.path()) is None:
            raise FileNotFoundError(
                f"No panel is stored in {self.store.root}; start one first"
            )
        self.table.finish_swap()
        return [
            self.store.spark.read.parquet(f"{state_path}/{name}")
            for name in ("donors", "gaps")
        ]

    def _depending_on(self, donors: DataFrame, gaps: DataFrame) -> DataFrame:
        """Read the monthly partitions in which these donors' premises have missing area fields."""
        return self.table.read_periods(
            _collect_months(gaps.join(donors, PREMISES_ID, "left_semi"))
        )

    def _upsert(self, changes: DataFrame) -> DataFrame:
        changes = materialize(changes)
        is_repaired = col(REPAIRED_BY).isNotNull()
        is_withdrawn = col(WITHDRAWN_BY).isNotNull()
        if months := _collect_months(changes):
            unchanged = _exclude_rows(
                self.table.read_periods(months),
                changes.where(is_repaired | is_withdrawn),
            )
            self.table.replace(unchanged.unionByName(changes))
        conditions = {
            "added": ~(is_repaired | is_withdrawn),
            "repaired": is_repaired,
            "withdrawn": is_withdrawn,
        }
        return changes.groupBy(PERIOD).agg(
            *(
                count_if(condition).alias(f"{change_type}_rows")
                for change_type, condition in conditions.items()
            )
        )

    def start(
        self, records: DataFrame, indicators: DataFrame, delivery_id: str
    ) -> None:
        """Build the panel from an initial delivery of raw records, overwriting any existing panel."""
        records = cleaning.coalesce_premises_ids(records)
        donors = materialize(AREA_FILL.donors(records))
        self.table.save(_build_panel_rows(records, indicators, donors, delivery_id))
        self._publish(donors, _donor_dependent_months(records))

    def apply(
        self, records: DataFrame, indicators: DataFrame, delivery_id: str
    ) -> DataFrame:
        """Insert a delivery of raw records, and re-impute stored rows whose premises gains a first or earlier donor.

        A record is skipped if its row id already exists in that month's partition, or if it was withdrawn.
        """
        current_donors, gaps = self._begin_update()
        stored = self.table.read_periods(_collect_months(records))
        records = _exclude_rows(
            cleaning.coalesce_premises_ids(records),
            stored.where(col(WITHDRAWN_BY).isNotNull()),
        )
        merged = AREA_FILL.donors(records).join(
            current_donors.withColumnRenamed(DONOR, "known"), PREMISES_ID, "full"
        )
        merged = materialize(merged.withColumn(DONOR, least(DONOR, "known")))
        donors = merged.drop("known")
        new_donors = merged.where(~col(DONOR).eqNullSafe(col("known"))).drop("known")

        added = _build_panel_rows(records, indicators, donors, delivery_id).join(
            stored.select(ROW_ID), ROW_ID, "left_anti"
        )
        repaired = _find_changed_rows(
            self._depending_on(new_donors, gaps), indicators, delivery_id, new_donors
        )
        change_counts = self._upsert(added.unionByName(repaired))
        self._publish(
            donors, gaps.unionByName(_donor_dependent_months(records)).distinct()
        )
        return change_counts

    def _next_donors(self, donors: DataFrame, withdrawn: DataFrame) -> DataFrame:
        """Return the next complete record for each premises whose donor is withdrawn, or null if there is none."""
        donor_ids = donors.select(PREMISES_ID, col(DONOR)[ROW_ID].alias(ROW_ID))
        affected_premises = materialize(
            donor_ids.join(withdrawn, ROW_ID, "left_semi").select(PREMISES_ID)
        )
        stored = (
            self.table.read_periods([]) if affected_premises.isEmpty() else self.read()
        )
        raw_areas = lookup_join(
            stored.select(ROW_ID, PREMISES_ID, f"{_OWN_AREA}.*"),
            affected_premises,
            [PREMISES_ID],
            ROW_ID,
            "inner",
        )
        return materialize(
            affected_premises.join(
                AREA_FILL.donors(_exclude_rows(raw_areas, withdrawn)),
                PREMISES_ID,
                "left",
            )
        )

    def withdraw(
        self, records: DataFrame, indicators: DataFrame, withdrawal_id: str
    ) -> DataFrame:
        """Withdraw the records with the given row ids and periods, ignoring any that are not in the panel.

        Rows imputed from a withdrawn record are re-imputed from their premises' next donor, or revert to their
        original area. Finding replacement donors scans the id and area columns of all months. Each withdrawn row
        becomes a tombstone that keeps its id and month, with all other data columns null, so that a replayed delivery
        cannot reinsert it.
        """
        current_donors, gaps = self._begin_update()
        records = materialize(records.select(ROW_ID, PERIOD))
        # Include rows that are already withdrawn, as an interrupted call may not have replaced them as donors.
        withdrawn = self.table.read_periods(_collect_months(records)).select(
            ROW_ID, PERIOD, ADDED_BY, WITHDRAWN_BY
        )
        withdrawn = materialize(
            withdrawn.join(records.select(ROW_ID), ROW_ID, "left_semi")
        )
        new_donors = self._next_donors(current_donors, withdrawn)
        repaired = _find_changed_rows(
            _exclude_rows(self._depending_on(new_donors, gaps), withdrawn),
            indicators,
            withdrawal_id,
            new_donors,
        )
        tombstones = withdrawn.where(col(WITHDRAWN_BY).isNull()).withColumn(
            WITHDRAWN_BY, lit(withdrawal_id)
        )
        change_counts = self._upsert(
            repaired.unionByName(tombstones, allowMissingColumns=True)
        )
        self._publish(
            current_donors.join(new_donors, PREMISES_ID, "left_anti").unionByName(
                new_donors.dropna(subset=DONOR)
            ),
            gaps,
        )
        return change_counts

    def revise_figures(self, indicators: DataFrame, revision_id: str) -> DataFrame:
        """Refresh income and population for all rows from a full indicator snapshot. Missing values become null.

        Change detection scans only the area and indicator columns of all months.
        """
        self._begin_update()
        months = _collect_months(
            _find_changed_rows(self.read(), indicators, revision_id)
        )
        return self._upsert(
            _find_changed_rows(self.table.read_periods(months), indicators, revision_id)
        )
