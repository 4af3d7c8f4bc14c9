"""The jobs: loads, quarantines, integrity reports and analytical reports."""
