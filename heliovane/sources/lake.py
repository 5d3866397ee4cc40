"""Paths of the data lake's layers, relative to its root."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at any path or URI that Spark can access, such as ``s3a://bucket/weather``."""

    root: str
    landing_prefix: str = "raw/landing"
    history_prefix: str = "raw/history"

    def __post_init__(self):
        for field_name in ("landing_prefix", "history_prefix"):
            object.__setattr__(self, field_name, getattr(self, field_name).strip("/"))

    def path(self, key: str) -> str:
        """Return the full path for a key relative to the root."""
        return f"{self.root.rstrip('/')}/{key}"

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self.path(f"checkpoints/{job}")

    def analytics(self, table: str) -> str:
        """Return the path of a published analytics table."""
        return self.path(f"analytics/{table}")

    @property
    def sites(self) -> str:
        return self.path("config/sites")

    @property
    def sensor_faults(self) -> str:
        return self.path("maintenance/sensor_faults")

    @property
    def history(self) -> str:
        return self.path(self.history_prefix)

    @property
    def refined(self) -> str:
        return self.path("refined/weather")

    @property
    def topic_mirror(self) -> str:
        return self.path("raw/topic")

    @property
    def raw_stream(self) -> str:
        return self.path("raw-streaming/weather")

    @property
    def processed_stream(self) -> str:
        return self.path("processed-streaming/weather")

    @property
    def gold(self) -> str:
        return self.analytics("energy_potential")

    @property
    def gold_csv(self) -> str:
        return self.analytics("energy_potential_csv")

    @property
    def unified_gold(self) -> str:
        return self.analytics("energy_potential_unified")
