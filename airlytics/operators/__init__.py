"""DataFrame transformations.

*Readings* have the columns ``city, reading_date, aqi, pm25, pm10, no2``, with null for missing
measurements. The sources already follow this convention; pass any other DataFrame through
``sources.tables.nan_to_null`` first.
"""
