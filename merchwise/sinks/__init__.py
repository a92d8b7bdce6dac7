"""Writers: published tables, replaced by partition, and JSON export."""
from merchwise.sinks.published import PublishedTable

__all__ = ["PublishedTable"]
