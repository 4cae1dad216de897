"""Build a clothing shop's catalog from an image directory, a product table and text files."""
