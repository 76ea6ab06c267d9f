"""IT-operations analytics on Spark.

Sign-in and security log reports, counter deltas and seasonal baselines,
ERP session and report statistics, directory reports and change plans,
expressed as DataFrame functions and Structured Streaming jobs.
"""

__version__ = "0.1.0"
