"""Sources and sinks: landed billing exports, the import manifest, the cost store and the legacy table."""
