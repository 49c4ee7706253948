"""Reading the landed tables and topics, and writing topics back."""
