"""Sources and sinks: table folders, harvest XML, file listings, change feeds, layers."""
