"""tidepool: a PySpark lakehouse toolkit for raw web events.

It turns landed JSON Lines objects into a staging table with lineage, a flat
deduplicated model, a star schema with repeatable surrogate keys, and the
reports that analysts run on top of it.  Every step is a DataFrame
transformation, so Catalyst plans and Spark runs the whole job.
"""

__version__ = "0.1.0"
