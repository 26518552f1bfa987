"""Sources and sinks: raw table loading, declared schemas, CSV landing files,
table writes and the keyed incremental merge of the cleaned sales table."""
