"""The demand table, maintained manually by planners and upserted with new plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from dockcast.functions.quantities import sum_where
from dockcast.operators.joins import semi_join_keys
from dockcast.operators.network_demand import PLAN_KEY
from dockcast.session import materialize
from dockcast.sources.lines import LINE_KEY
from dockcast.stores.keyed import KeyedTable


class DemandTable(KeyedTable):
    """Packages per warehouse, target date and group. A warehouse-day has a single origin: ``manual`` or ``plan``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["warehouse", "target_date"])

    def start_from(self, lines_df: DataFrame) -> None:
        """Initialize the table from parsed ``ok`` demand lines, keeping the last per key by file name and line number."""
        latest_packages = max_by("nb_packages", struct(*LINE_KEY)).alias("nb_packages")
        manual_df = lines_df.groupBy(*PLAN_KEY).agg(latest_packages)
        self.write(
            manual_df.withColumns(
                {"origin": lit("manual"), "replaced_packages": lit(None).cast("long")}
            )
        )

    def merge(self, plan_df: DataFrame) -> None:
        """Overwrite each warehouse-day in the plan, recording each row's previous manual value in ``replaced_packages``."""
        is_new = col("origin").isNull()
        manual_packages = when(col("origin") == "manual", col("nb_packages")).otherwise(
            col("replaced_packages")
        )
        plan_df = materialize(plan_df.select(*PLAN_KEY, "nb_packages"))
        combined_df = plan_df.unionByName(
            semi_join_keys(self.read(), plan_df.select("target_date")),
            allowMissingColumns=True,
        )
        merged_df = combined_df.groupBy(*PLAN_KEY).agg(
            bool_or(is_new).alias("in_plan"),
            sum_where(is_new, "nb_packages").alias("nb_packages"),
            F.max(manual_packages).alias("replaced_packages"),
        )
        self.replace(merged_df.filter("in_plan").withColumn("origin", lit("plan")))
