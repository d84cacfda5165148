"""Runs of the operators over a folder of stored tables, and the jobs that
change tables (loads, merges, snapshots, syncs)."""
