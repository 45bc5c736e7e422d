"""Write web pages to WARC archives and read archives with recovery from corruption."""
