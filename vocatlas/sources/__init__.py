"""Reading raw sources and publishing reports."""

from vocatlas.sources.scan import Sources, read_source, scan_source, validate_scope, validate_states

__all__ = ["Sources", "read_source", "scan_source", "validate_scope", "validate_states"]
