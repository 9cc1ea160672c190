"""DataFrame transformations that turn staged text into trips, stations and reports."""
