"""seatwise: applicant-to-position matching and seat allocation on Spark."""

__version__ = "0.1.0"
