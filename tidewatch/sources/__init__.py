"""Sources and sinks: tables, CSV snapshots, history files, pages and stores."""
