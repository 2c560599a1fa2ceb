"""Data sources and sinks: table directories, the web API, CSV dumps and a relational database."""
