"""Current holdings derived from the stream of investor workbook uploads."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.jobs.outputs import Outputs
from lotwise.operators.exports import (
    LOT_HEADERS,
    get_latest_uploads,
    extract_workbook_lots,
)
from lotwise.sinks.keyed_table import KeyedTable
from lotwise.sources.tables import WORKBOOKS
from lotwise.sources.workbooks import scan_workbooks
from lotwise.streaming.base import UpsertJob, look_up
from lotwise.workspace import materialize


class WorkbookPositions(UpsertJob):
    """Maintain the lots from each portfolio's latest readable upload, and quarantine unreadable uploads."""

    NAME = "workbook_positions"
    STREAMED = (WORKBOOKS,)
    KEY = ("portfolio_id",)
    COLUMNS = "portfolio_id BIGINT, asset_type STRING, row_no INT, upload_id BIGINT, ticker STRING, quantity DOUBLE"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.quarantine = Outputs(spark, self.folder).unreadable_uploads
        # Track the latest upload separately, because an upload with no lots must still supersede older ones.
        upload_schema = (
            "portfolio_id BIGINT, uploaded_at TIMESTAMP_NTZ, upload_id BIGINT"
        )
        self.in_force = KeyedTable(
            spark, f"{self.folder}/in_force", upload_schema, self.KEY
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        workbooks = scan_workbooks(batch_df, LOT_HEADERS)
        incoming = workbooks.readable.select(self.in_force.schema.names)
        existing = look_up(self.in_force, incoming.select("portfolio_id"))
        latest_uploads = materialize(
            get_latest_uploads(incoming.unionByName(existing)).join(
                incoming, "upload_id", "left_semi"
            )
        )
        self.quarantine.upsert(workbooks.unreadable)
        self.table.upsert(
            extract_workbook_lots(workbooks.cells, latest_uploads),
            replacing=latest_uploads,
        )
        self.in_force.upsert(latest_uploads)
