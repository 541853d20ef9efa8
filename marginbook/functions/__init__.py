"""Column expressions for timestamps, monetary amounts and CSV text.

All are independent of the session's time zone, ANSI mode and decimal settings.
"""
