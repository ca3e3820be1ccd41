"""Warehouse repair and enrichment jobs that write new tables and leave the sources unchanged."""
