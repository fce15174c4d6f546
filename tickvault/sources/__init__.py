"""Sources and sinks: landed responses, versioned tables, catalog tables, exports."""
