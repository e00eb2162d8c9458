"""Measure, AQI category and season definitions shared by all reports."""

POLLUTANTS = ("pm25", "pm10", "no2")
MEASURES = ("aqi", *POLLUTANTS)

# Natural key of a daily reading. Sources do not enforce it.
DAY_KEY = ("city", "reading_date")

# AQI categories from best to worst, each with its inclusive upper bound.
CATEGORY_BOUNDS = {
    "Good": 50,
    "Satisfactory": 100,
    "Moderate": 200,
    "Poor": 300,
    "Severe": float("inf"),
}

# AQI breakpoints and the corresponding pollutant concentrations, in micrograms per cubic meter.
AQI_BREAKPOINTS = (50, 100, 200, 300, 400)
BREAKPOINTS = {
    "pm25": (30, 60, 90, 120, 250),
    "pm10": (50, 100, 250, 350, 430),
    "no2": (40, 80, 180, 280, 400),
}

# Air quality is poor when the AQI is strictly above this value.
POOR_AQI_THRESHOLD = 200

# Calendar months in each season.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Monsoon": (6, 7, 8),
    "Post-Monsoon": (9, 10, 11),
}

# Maps CSV delivery headers, in their usual order, to target column names.
DELIVERY_COLUMNS = {
    "City": "city",
    "Date": "reading_date",
    "AQI": "aqi",
    "PM2.5": "pm25",
    "PM10": "pm10",
    "NO2": "no2",
}
