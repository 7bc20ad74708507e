"""DataFrame -> DataFrame transforms over trips, requests and the prediction log."""
