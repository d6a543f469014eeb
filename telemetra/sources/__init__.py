"""Table loading, message sources, sinks and catalog tables."""
