"""Structured Streaming jobs: landing stop_times, keeping rides current, answering requests.

Every job writes through ``foreachBatch`` into stored tables with idempotent
batch logic (anti-joins or bucket overwrites), so a micro-batch replayed after a
restart neither repeats nor loses rows; progress lives in the query's
checkpoint location.
"""
