"""DataFrame-to-DataFrame operators that the reports are composed of."""
