"""Data lake layout: the path and partitioning of each table."""

from dataclasses import dataclass

from tillwatch.sources.tables import Table


@dataclass(frozen=True)
class Lake:
    """A set of tables that share a base directory and storage format."""

    base: str
    format: str = "parquet"

    def table(self, name: str, *partition_by: str, clustered: bool = False) -> Table:
        """Return the table ``name`` under the base directory."""
        return Table(f"{self.base}/{name}", partition_by, self.format, clustered)

    @property
    def bronze(self) -> Table:
        """All parsed messages."""
        return self.table("bronze", "processing_date")

    @property
    def silver(self) -> Table:
        """All cleaned payments, including duplicates."""
        return self.table("silver", "transaction_date", clustered=True)

    @property
    def first_copies(self) -> Table:
        """Cleaned payments, deduplicated to the first record of each."""
        return self.table("silver_first", "transaction_date", clustered=True)

    @property
    def current_versions(self) -> Table:
        """Cleaned payments, deduplicated to the latest record of each."""
        return self.table("silver_current", "transaction_date", clustered=True)

    @property
    def scored(self) -> Table:
        """All cleaned payments with their fraud scores."""
        return self.table("fraud_detection", "risk_level")

    @property
    def alerts(self) -> Table:
        """Scored payments that need review."""
        return self.table("alerts")

    @property
    def sessions(self) -> Table:
        """Closed payment sessions per user."""
        return self.table("sessions", "session_date", clustered=True)

    @property
    def sketches(self) -> Table:
        """Sketches of users and devices per day and country."""
        return self.table("sketches", "transaction_date")

    def metrics(self, name: str) -> Table:
        """Return a windowed metrics table, such as gold."""
        return self.table(f"metrics/{name}", "window_date")

    def repairs(self, name: str) -> Table:
        """Return the table of corrections that override rows in a streaming metrics table."""
        return self.metrics(f"{name}_repairs")
