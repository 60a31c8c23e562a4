"""Reading and writing data: trading tables, delimited text, XML feeds and table snapshots."""
