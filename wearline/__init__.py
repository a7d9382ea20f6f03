"""Engine-health analytics and remaining-useful-life (RUL) prediction on Apache Spark."""

__version__ = "0.2.0"
