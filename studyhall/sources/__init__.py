"""Sources and sinks: raw log readers, field specs, loads and warehouse tables."""

from studyhall.sources import loads, specs, tables

__all__ = ["loads", "specs", "tables"]
