"""DataFrame transformations that turn raw device records into visits, reports and models."""
