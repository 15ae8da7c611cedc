-- What the stream gives when the uploads arrive together, or in order of their ids.
SELECT upload_id, line_no, id, name, datetime, department_id, job_id FROM @append_generated_ids
