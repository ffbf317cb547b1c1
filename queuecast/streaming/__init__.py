"""Streaming jobs that incrementally update tables as files arrive.

Reports can arrive arbitrarily late and must still be processed, so no job uses a watermark. Where the state
needed to apply a report would be as large as the feed, it is stored in tables partitioned by month, and each
micro-batch reads only the affected weeks. Micro-batches are idempotent, so restarting a job with the same
store neither loses nor duplicates records.
"""
