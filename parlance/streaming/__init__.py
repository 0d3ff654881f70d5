"""Incremental forms of the crawl, the download ledger and the results table.

Each job streams the new files of a folder into a table with Structured
Streaming and its file sink; restarts resume from the checkpoint.
"""
