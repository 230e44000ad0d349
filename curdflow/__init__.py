"""curdflow: a Spark-native daily retail ELT engine.

A cheese web shop lands one batch a day (shoppers, products, campaign tags and
sales) as CSV.  curdflow stages those files into typed tables, enriches each
day's sales through a star join, and upserts them by ``sale_id`` into a
revenue table stored by calendar day, as batch jobs or as a Structured
Streaming ingest.  Every step is a DataFrame plan; nothing is collected to the
driver except small, bounded lists such as the days a merge touches.
"""

__version__ = "0.1.0"
