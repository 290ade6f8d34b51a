SELECT dataset_id, classification, location, steward
FROM catalog_entries
WHERE starts_with(lower(trim(classification)), 'restricted')
