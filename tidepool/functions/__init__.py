"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""
from tidepool.functions.time import epoch_seconds, event_time

__all__ = [
    "epoch_seconds", "event_time",
    
]
