-- Active registry entries (a missing active flag means active), values as read.
SELECT id, nome, url, url_base, email FROM registry_entries WHERE ativa IS NULL OR ativa
