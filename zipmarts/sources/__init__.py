"""Sources and sinks: table folders, landed JSON pages and the snapshot store."""
