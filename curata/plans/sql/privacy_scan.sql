SELECT candidate_id,
       sum((record_id IS NOT NULL)::BIGINT + (sensor_id IS NOT NULL)::BIGINT + (site IS NOT NULL)::BIGINT
           + (source_object IS NOT NULL)::BIGINT + (source_sha256 IS NOT NULL)::BIGINT) AS string_values,
       sum(coalesce(contains(record_id, '@'), false)::BIGINT + coalesce(contains(sensor_id, '@'), false)::BIGINT
           + coalesce(contains(site, '@'), false)::BIGINT + coalesce(contains(source_object, '@'), false)::BIGINT
           + coalesce(contains(source_sha256, '@'), false)::BIGINT) AS at_sign_values
FROM candidate_rows
GROUP BY candidate_id
