-- Name, creator and creation time of the weekly refresh job.
SELECT job_id, name, creator_id, create_time FROM jobs WHERE job_id = '731904455210386'
