"""DataFrame-to-DataFrame transformations.

Terminology: a *cell* is one store, department and week. The *panel* is sales aggregated to one row per
store and week, with the total in ``y``. A *series* is the rows of one store, or of one store and
department, in date order. A series has one row per date, so its length is bounded by the date range. This
makes window functions over a series safe regardless of skew in the raw data.
"""
