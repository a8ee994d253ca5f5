"""Column expressions shared by the jobs: addresses, fees, time and message codecs."""
