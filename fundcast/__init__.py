"""fundcast: crowdfunding analytics and funding prediction on Spark.

The library turns the raw tables of a classroom crowdfunding platform
(projects, teachers, schools, resources, donors, donations, and the older
application tables) into cleaned and staged tables, reports, text and
category features, and trained boosted-tree classifiers that predict which
requests get funded or approved.

Layout:

* ``fundcast.sources``   table schemas, readers, writers, staging and ingest
* ``fundcast.functions`` column expressions: text cleaning, tags, dates, bins, hashes
* ``fundcast.operators`` DataFrame operators: roll-ups, profiles, sampling,
  encoders, TF-IDF, metrics, models, tuning and what-if scenarios
* ``fundcast.plans``     end-to-end jobs that take ``(spark, data_dir)``
* ``fundcast.streaming`` Structured Streaming jobs over the donation feed

Operators never create a session; they take and return DataFrames.
"""

__version__ = "0.1.0"
