"""Third-party data: countries, currencies, postal codes and weather."""
