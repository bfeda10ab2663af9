"""End-to-end queries over a folder of tables, and the jobs that write their outputs."""
