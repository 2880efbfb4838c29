"""Parse the event feed, landed API responses and landed files into typed rows."""
