SELECT * FROM provider_records
WHERE coalesce(credential, '') IN ('', 'MD', 'DO')
  AND (coalesce(primary_specialty, '') = '' OR NOT (contains(coalesce(primary_specialty, ''), 'AUDIOLOGIST') OR contains(coalesce(primary_specialty, ''), 'MIDWIFE') OR contains(coalesce(primary_specialty, ''), 'OPTOMETRY') OR contains(coalesce(primary_specialty, ''), 'PHILOSOPHY') OR contains(coalesce(primary_specialty, ''), 'WORKER') OR contains(coalesce(primary_specialty, ''), 'PRACTITIONER') OR contains(coalesce(primary_specialty, ''), 'ASSISTANT') OR contains(coalesce(primary_specialty, ''), 'THERAPIST') OR contains(coalesce(primary_specialty, ''), 'NURSE') OR contains(coalesce(primary_specialty, ''), 'NUTRITIONIST')))
