"""Column expressions for the clinic's text, dates, statuses and form fields.

All use built-in Spark functions, and none raises on invalid input, even in ANSI mode.
"""
