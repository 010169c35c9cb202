"""Reading message tables and topic transports."""
