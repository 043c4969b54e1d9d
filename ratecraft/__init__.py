"""ratecraft: rating analytics and additive rating models on Spark DataFrames.

The package loads user-item ratings and a movie catalog, cleans and joins them,
makes repeatable stratified train/test/validation splits, profiles the ratings,
and fits, tunes and scores an additive model
``rating ~ mu + movie + user + weekday + genre`` by RMSE.  Every operator is a
DataFrame transformation; only scalars (means, quantile cut points, a chosen
penalty) ever reach the Spark driver.

Layout:

* ``sources``   -- table readers with declared schemas, raw-line parsers and
  restart-safe table writes.
* ``functions`` -- column expressions (UTC calendar, clamping, RMSE).
* ``operators`` -- DataFrame-to-DataFrame operators (join, split, profile,
  model, data quality, approximate profiles, latent factors).
* ``plans``     -- whole jobs that read tables by path and return results.
* ``streaming`` -- Structured Streaming versions of the running profiles.
"""

__version__ = "0.1.0"
