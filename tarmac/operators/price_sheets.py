"""Price sheets that name contracts, suppliers and parts by code, turned into rows with ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import with_positions


def _lowest_id(table: DataFrame, code: str, id_column: str) -> DataFrame:
    """One id per code, so that no row that is looked up becomes two."""
    return table.filter(F.col(code).isNotNull()).groupBy(code).agg(F.min(id_column).alias(id_column))


def with_known_ids(sheets: DataFrame, suppliers: DataFrame, parts: DataFrame) -> DataFrame:
    """`sheets` with supplier_id, part_id and `reason`: why the row cannot be loaded, or NULL."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in
               ("supplier_code", "part_number", "contract_code", "start_date", "currency", "effective_from")]
    unknown = [F.when(F.col("supplier_id").isNull(), F.lit("unknown supplier_code")),
               F.when(F.col("part_id").isNull(), F.lit("unknown part_number"))]
    return (sheets.join(_lowest_id(suppliers, "supplier_code", "supplier_id"), "supplier_code", "left")
            .join(_lowest_id(parts, "part_number", "part_id"), "part_number", "left")
            .withColumn("reason", F.coalesce(*missing, *unknown)))


def new_contracts(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """A contract for every code that is not stored yet, from its first loadable sheet row.

    Ids go on from the highest stored one, in the order of these rows.
    """
    fields = F.struct("sheet_row_id", "supplier_id", "start_date", "end_date", "currency")
    first = (rows.filter("reason is null").join(contracts, "contract_code", "left_anti")
             .groupBy("contract_code").agg(F.min_by(fields, "sheet_row_id").alias("_row")).select("contract_code", "_row.*"))
    highest = contracts.agg(F.max("contract_id")).first()[0] or 0
    return with_positions(first, ["sheet_row_id"], "contract_id", after=highest).drop("sheet_row_id")


def bound_to_contracts(rows: DataFrame, contracts: DataFrame, created: DataFrame) -> DataFrame:
    """`rows` with contract_id and is_new_contract; a row whose supplier is not its contract's gets a `reason`."""
    stored = contracts.groupBy("contract_code").agg(F.min_by(F.struct("contract_id", "supplier_id"), "contract_id").alias("_c"))
    known = stored.select("contract_code", "_c.contract_id", F.col("_c.supplier_id").alias("_owner"),
                          F.lit(False).alias("is_new_contract"))
    known = known.union(created.select("contract_code", "contract_id", "supplier_id", F.lit(True)))
    foreign = F.when(~F.col("supplier_id").eqNullSafe(F.col("_owner")), F.lit("supplier of another contract"))
    return rows.join(known, "contract_code", "left").withColumn("reason", F.coalesce("reason", foreign)).drop("_owner")
