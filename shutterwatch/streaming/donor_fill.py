"""Streaming donor imputation, where a record's donor may arrive in a later batch."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shutterwatch.operators.imputation import DONOR, DONOR_ID, DonorFill
from shutterwatch.operators.joins import Lookup
from shutterwatch.runtime.concurrency import run_concurrently
from shutterwatch.sources.tables import TableStore
from shutterwatch.streaming.feeds import run_available_now
from shutterwatch.streaming.sinks import AppendTable, UpsertTable


def update_filled_table(records: DataFrame, imputer: DonorFill, root: str) -> DataFrame:
    """Update the imputed table under ``root`` from a stream and return it.

    The result always matches batch imputation of all records received so far. Complete records never
    change, so they are append-only. Incomplete records are stored separately and rewritten only when
    their entity gets its first donor or an earlier one.
    """
    spark = records.sparkSession
    null_donor_id = lit(None).cast(records.schema[imputer.order].dataType)
    schema = records.withColumn(DONOR_ID, null_donor_id).schema
    complete = AppendTable(TableStore(spark, f"{root}/complete"), schema)
    incomplete = UpsertTable(
        TableStore(spark, f"{root}/incomplete"), schema, [imputer.order]
    )
    donors = UpsertTable(
        TableStore(spark, f"{root}/donors"),
        imputer.donors(records).schema,
        [imputer.entity],
    )

    def update_incomplete(batch_df: DataFrame, batch_id: int) -> None:
        known_donors = donors.read(before=batch_id).withColumnRenamed(DONOR, "known")
        is_earlier = col("known").isNull() | (
            col(DONOR)[imputer.order] < col("known")[imputer.order]
        )
        donor_updates = (
            imputer.donors(batch_df)
            .join(known_donors, imputer.entity, "left")
            .where(is_earlier)
            .drop("known")
        )
        new_donors = Lookup(donor_updates, [imputer.entity])
        donors.write(new_donors.table, batch_id)
        join_new_donors = partial(
            new_donors.attach, spread_by=imputer.order, how="inner"
        )
        reimputed = imputer.take_donor(
            join_new_donors(incomplete.read_some(join_new_donors, before=batch_id))
        )
        to_impute = batch_df.where(~imputer.is_complete)
        batch_donors = donors.read(before=batch_id + 1).join(
            to_impute.select(imputer.entity).distinct(), imputer.entity, "left_semi"
        )
        incomplete.write(
            imputer.apply(to_impute, batch_donors).unionByName(reimputed), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: complete.write(
                batch_df.where(imputer.is_complete).withColumn(DONOR_ID, null_donor_id),
                batch_id,
            ),
            lambda: update_incomplete(batch_df, batch_id),
        )

    run_available_now(
        records.writeStream.foreachBatch(process_batch), f"{root}/checkpoint"
    )
    return complete.read().unionByName(incomplete.read())
