"""Current state and history of crime records delivered in versions."""
