"""callscope: contact-centre call-log analytics on Spark.

The package turns raw voicebot call logs into typed, deduplicated and cleaned
tables, answers the standard traffic, outcome, failure, agent, location,
language and flow reports over them, trains and evaluates call-success
classifiers with Spark ML, and keeps stored tables current from streams of new
records and corrections. Every operator is a DataFrame-to-DataFrame function,
so the work is planned by Catalyst and runs wherever the session runs.
"""

__all__ = ["schema"]
