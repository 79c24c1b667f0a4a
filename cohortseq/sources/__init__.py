"""Sources and sinks: typed tables read from Parquet, text formats and reports."""
