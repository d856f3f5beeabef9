"""hearthcast: cold-weather forecasting features for many houses, built on Spark.

The package turns landed home-automation sensor states and hourly weather
responses into typed readings, gap-filled hourly series, aligned indoor and
outdoor hours, daily features with moving averages, and trained MLlib
classifiers that flag cold days. Every operator is a DataFrame-to-DataFrame
function keyed by ``site_id`` so that any number of sites run in one plan.
"""

__version__ = "0.2.0"
